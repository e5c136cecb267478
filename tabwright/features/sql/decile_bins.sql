-- uses: upload_cells
-- The number cells of the labelled dwellings and assays, each with its column's deciles and its bin.
with used as (
    select * from upload_cells
    semi join (select table_name, row_no from upload_cells where column_name in ('rent', 'outcome') and txt is not null)
        using (table_name, row_no)
    where is_number and column_name != 'sample_id'
), sorted as (
    select table_name, column_name, list(x order by x) filter (x is not null) as xs from used group by all
), cuts as (
    select table_name, column_name, [xs[(k * len(xs) + 9) // 10] for k in range(1, 10)] as deciles from sorted
)
select table_name, row_no, column_name, x, deciles, if(x is null, -1, len([d for d in deciles if d < x])) as bin
from used join cuts using (table_name, column_name)
