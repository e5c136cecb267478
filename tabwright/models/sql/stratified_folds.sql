select row_no, order_status,
    (5 * (row_number() over (partition by order_status order by row_no) - 1)
        // count(*) over (partition by order_status))::int as fold
from purchases
where order_status is not null
