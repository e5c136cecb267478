-- uses: upload_columns
with filled as (
    select row_no, column_name as feature,
        if(c.is_number, coalesce(x, median),
            dense_rank() over (partition by column_name order by coalesce(txt, top_text)) - 1) as v
    from upload_cells join upload_columns c using (table_name, column_name)
    where table_name = 'dwellings' and n_rows >= 50 and (missing_pct < 50 or column_name = 'rent')
)
select row_no, feature, coalesce((v - avg(v) over own) / nullif(stddev_pop(v) over own, 0), 0) as feature_value, target
from filled join (select row_no, v as target from filled where feature = 'rent' and v is not null) using (row_no)
where feature != 'rent'
window own as (partition by feature)
