select make_timestamp(epoch_us(ordered_at))::date as order_day, category, count(*) as n_rows,
    coalesce(sum(total_sales) filter (isfinite(total_sales)), 0) as total,
    avg(total_sales) filter (isfinite(total_sales)) as mean_sales
from purchases
where ordered_at is not null and category is not null
group by all
