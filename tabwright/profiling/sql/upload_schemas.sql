select table_name, column_name, ordinal_position as column_no,
    case data_type when 'BIGINT' then 'integer' when 'DOUBLE' then 'double' when 'VARCHAR' then 'string'
        when 'BOOLEAN' then 'boolean' else 'timestamp' end as kind,
    data_type in ('BIGINT', 'DOUBLE') as is_number
from information_schema.columns
where table_name in ('purchases', 'subscribers', 'dwellings', 'assays') and column_name != 'row_no'
