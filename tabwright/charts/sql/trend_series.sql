with days as (
    select channel, make_timestamp(epoch_us(ordered_at))::date as order_day, count(*) as n_rows,
        avg(total_sales) as mean_sales
    from purchases
    where ordered_at is not null and channel is not null and isfinite(total_sales)
    group by all
), ends as (
    select channel, arg_min(mean_sales, order_day) as opening, arg_max(mean_sales, order_day) as closing
    from days group by all having count(*) > 1
)
select days.*, 100 * (closing - opening) / (abs(opening) + 1e-9) as change_pct,
    case when change_pct > 0 then 'increased' when change_pct <= 0 then 'decreased' end as direction,
    abs(change_pct) > 20 as is_significant
from days left join ends using (channel)
