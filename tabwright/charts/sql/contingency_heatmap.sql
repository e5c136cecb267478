with used as (
    select row_no, product, ship_region from purchases where product is not null and ship_region is not null
)
select product, ship_region, count(row_no) as n_rows
from (select * from (select distinct product from used), (select distinct ship_region from used))
left join used using (product, ship_region)
group by all
