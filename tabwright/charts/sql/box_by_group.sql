with sales as (
    select category, total_sales as x from purchases where category is not null and isfinite(total_sales)
), quartiles as (
    select category, count(*) as n_rows, min(x) as min_value, quantile_cont(x, 0.25) as q25, median(x) as median,
        quantile_cont(x, 0.75) as q75, max(x) as max_value, stddev_samp(x) as std
    from sales group by all
), boxes as (
    select quartiles.*,
        count(*) filter (x < q25 - 1.5 * (q75 - q25) - 1e-9 or x > q75 + 1.5 * (q75 - q25) + 1e-9) as n_outliers
    from quartiles join sales using (category) group by all
)
select *, max(std) over () / (min(std) over () + 1e-9) as spread_ratio,
    coalesce(spread_ratio > 2, false) as spread_differs
from boxes
