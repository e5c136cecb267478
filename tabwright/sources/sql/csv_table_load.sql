-- uses: upload_cells
-- Holds as long as every text column has a value that reads as no other type.
with loaded as (
    select column_name, kind,
        if(txt in ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None'), null, txt) as field
    from upload_cells
    where table_name = 'purchases'
)
select column_name, if(count(field) = 0, 'string', kind) as inferred_type, count(*) as n_rows,
    count(*) - count(field) as n_missing, count(distinct field) as n_distinct,
    if(inferred_type = 'string', coalesce(sum(length(field)), 0), null)::bigint as n_chars
from loaded
group by column_name, kind
