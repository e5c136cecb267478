-- uses: upload_cells
with sums as (
    select column_name, txt, coalesce(sum(total_sales) filter (isfinite(total_sales)), 0) as y
    from upload_cells join purchases using (row_no)
    where table_name = 'purchases' and txt is not null
        and column_name in (
            'customer_id', 'ship_region', 'channel', 'category', 'payment_type', 'product', 'order_status')
    group by all
), ordered as (
    select column_name as group_column, count(*) as n_groups, sum(y) as total,
        list(txt order by round(y, 2) desc, txt) as labels, list(y order by round(y, 2) desc, txt) as ys
    from sums group by all
)
select group_column, n_groups, total, labels[1] as top_group, labels[-1] as bottom_group,
    if(total > 0, 100 * ys[1] / total, 0) as top_pct,
    if(total > 0, 100 * list_sum(ys[1:3]) / total, 0) as top_three_pct,
    if(n_groups > 1 and ys[-1] > 0, ys[1] / ys[-1], null) as lead_ratio,
    case when top_pct > 40 then 'concentrated' when n_groups > 3 and top_pct < 20 then 'even'
        else 'mixed' end as verdict,
    top_three_pct > 80 as top_heavy
from ordered
