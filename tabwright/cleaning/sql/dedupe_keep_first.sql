select min(row_no) as row_no, order_id, customer_id, count(*) as n_copies
from purchases
group by order_id, customer_id, ordered_at, ship_region, channel, category, payment_type, product, currency,
    ship_date, parcel_weight, gift, quantity, remark, order_status,
    [if(isnan(x), null, x) for x in [total_sales, unit_price, discount, shipping_cost, delivery_days, rating]]
