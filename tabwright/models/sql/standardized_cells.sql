-- uses: upload_cells
-- The number cells of all dwellings and assays, standardized on the labelled rows.
with labels as (
    select table_name, row_no, txt as label from upload_cells where column_name in ('rent', 'outcome')
), cells as (
    select table_name, row_no, column_name, label, x, if(label is null, null, x) as used
    from upload_cells join labels using (table_name, row_no)
    where is_number and column_name not in ('rent', 'sample_id')
)
select table_name, row_no, column_name, label,
    coalesce((x - avg(used) over own) / nullif(stddev_pop(used) over own, 0), 0) as z
from cells
window own as (partition by table_name, column_name)
