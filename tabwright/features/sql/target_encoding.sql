with targets as (
    select row_no, product, customer_id, if(isfinite(total_sales), total_sales, null) as y from purchases
), means as (
    select row_no, avg(y) over () as overall,
        avg(y) over (partition by product) as product_mean, count(y) over (partition by product) as product_n,
        avg(y) over (partition by customer_id) as customer_mean, count(y) over (partition by customer_id) as customer_n
    from targets
)
select row_no,
    overall + coalesce((product_mean - overall) / (1 + exp(20 - product_n)), 0) as product_encoded,
    overall + coalesce((customer_mean - overall) / (1 + exp(20 - customer_n)), 0) as customer_encoded
from means
