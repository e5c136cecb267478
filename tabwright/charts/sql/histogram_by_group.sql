with days as (
    select channel, delivery_days as x from purchases where isfinite(delivery_days)
), span as (
    select min(x) as low, max(x) - min(x) as width, avg(x) as overall_mean,
        (case when width = 0 then 1 when width <= 5 then least(15, greatest(8, count(distinct x) // 2))
            when width <= 20 then 20 else least(35, greatest(15, floor(sqrt(count(*))))) end)::int as n_bins
    from days
)
select channel, bin_no::int as bin_no, n_bins, low + width * bin_no / n_bins as low_edge,
    low + width * (bin_no + 1) / n_bins as high_edge,
    count(*) filter (width = 0 or least(n_bins - 1, floor(n_bins * (x - low) / width + 1e-9)) = bin_no) as n_rows,
    overall_mean
from days, (select *, unnest(range(n_bins)) as bin_no from span)
where channel is not null
group by all
