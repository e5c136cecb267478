-- uses: upload_cells
with texts as (
    select row_no, max(trimmed) filter (column_name = 'parcel_weight') as weight,
        max(trimmed) filter (column_name = 'ship_date') as shipped
    from upload_cells
    where table_name = 'purchases'
    group by all
)
select row_no,
    if(regexp_full_match(weight, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        and isfinite(try_cast(weight as double)), try_cast(weight as double), null) as parcel_weight,
    if(regexp_full_match(shipped, '[0-9]{4}-[0-9]{2}-[0-9]{2}') and shipped not like '0000%',
        try_cast(shipped as date), null) as ship_date,
    weight is not null and parcel_weight is null as weight_failed,
    shipped is not null and ship_date is null as date_failed
from texts
