-- uses: value_log
with spans as (
    select model_name, min(actual - predicted) as low, max(actual - predicted) - low as width from value_log group by 1
), binned as (
    select model_name, row_no,
        if(width = 0, 0, least(39, floor(40 * (actual - predicted - low) / width + 1e-9))) as bin_no
    from value_log join spans using (model_name)
)
select model_name, bin_no::int as bin_no, low + width * bin_no / 40 as low_edge,
    low + width * (bin_no + 1) / 40 as high_edge, count(row_no) as n_rows
from (select *, unnest(range(if(width = 0, 1, 40))) as bin_no from spans) left join binned using (model_name, bin_no)
group by all
