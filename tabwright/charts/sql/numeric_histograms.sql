-- uses: upload_columns
with bins as (
    select table_name, column_name, min_value as low, max_value - min_value as width,
        unnest(range(if(min_value = max_value, 1, 30))) as bin_no
    from upload_columns
    where table_name = 'assays' and kind = 'double'
)
select column_name, bin_no::int as bin_no, low + width * bin_no / 30 as low_edge,
    low + width * (bin_no + 1) / 30 as high_edge,
    count(*) filter (width = 0 or least(29, floor(30 * (x - low) / width + 1e-9)) = bin_no) as n_rows
from bins join upload_cells using (table_name, column_name)
where x is not null
group by all
