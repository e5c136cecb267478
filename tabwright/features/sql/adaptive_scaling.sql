-- uses: upload_columns
with scales as (
    select table_name, column_name, if(avg(abs(skewness)) over () > 1, 'robust', 'standard') as method,
        if(method = 'robust', median, mean) as centre,
        if(method = 'robust', q75 - q25, std * sqrt((n_present - 1) / n_present)) as divisor
    from upload_columns
    where table_name = 'dwellings' and kind = 'double' and column_name != 'rent'
), scaled as (
    select row_no, method, column_name, coalesce((x - centre) / coalesce(nullif(divisor, 0), 1), 0) as v
    from upload_cells join scales using (table_name, column_name)
)
select * from scaled pivot (max(v) for column_name in (
    'floor_area', 'floor_area_sqft', 'living_area', 'building_age', 'km_to_center', 'energy_use', 'service_charge'))
