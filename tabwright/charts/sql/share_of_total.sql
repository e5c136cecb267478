with totals as (
    select product, coalesce(sum(total_sales) filter (isfinite(total_sales)), 0) as total
    from purchases where product is not null group by all
)
select *, if(sum(total) over () > 0, 100 * total / sum(total) over (), null) as share_pct,
    (row_number() over (order by round(total, 2) desc, product))::int as rank_no, rank_no = 1 as is_leader
from totals
