-- uses: upload_cells
with texts as (
    select row_no, column_name, lower(trimmed) as v
    from upload_cells
    where table_name = 'subscribers' and kind in ('string', 'boolean')
), levels as (
    select column_name, v as level, count(*) over (partition by column_name) as k
    from (select distinct column_name, v from texts where v is not null)
    qualify k <= 10 and row_number() over (partition by column_name order by v) > 1
)
select row_no, if(k = 2, column_name, column_name || '_' || level) as feature,
    if(k = 2, v = level, coalesce(v = level, false))::int as feature_value
from texts join levels using (column_name)
