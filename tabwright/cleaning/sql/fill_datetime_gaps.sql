with neighbours as (
    select row_no, ordered_at as own, last_value(ordered_at ignore nulls) over (order by row_no) as earlier,
        last_value(ordered_at ignore nulls) over (order by row_no desc) as later
    from purchases
)
select row_no, coalesce(earlier, later) as ordered_at,
    case when own is not null then 'own' when earlier is not null then 'earlier' when later is not null then 'later'
        else 'none' end as filled_from
from neighbours
