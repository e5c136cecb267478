-- uses: value_log
select model_name,
    (row_number() over (partition by model_name order by round(abs_error, 9) desc, row_no))::int as rank_no,
    row_no, actual, predicted, abs_error, order_id, customer_id, ordered_at, ship_region, channel
from value_log left join purchases using (row_no)
qualify rank_no <= 10
