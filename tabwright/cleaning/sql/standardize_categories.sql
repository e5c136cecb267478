-- uses: upload_values
select table_name, column_name, txt as spelling, lower(trimmed) as canonical,
    first_value(txt) over (partition by table_name, column_name, lower(trimmed) order by n desc, txt) as standard,
    n as n_rows
from upload_values
where kind = 'string' and table_name != 'assays'
qualify count(*) over (partition by table_name, column_name) <= 50
    and count(*) over (partition by table_name, column_name, lower(trimmed)) > 1
