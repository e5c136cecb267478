-- uses: standardized_cells
with points as (
    select row_no, label::double as rent, list(z order by column_name) as v
    from standardized_cells
    where column_name in ('floor_area', 'building_age', 'km_to_center', 'service_charge')
    group by all
), nearest as (
    select asked.row_no, donor.rent, list_distance(asked.v, donor.v) as distance
    from points asked, points donor
    where donor.rent is not null and donor.row_no != asked.row_no
    qualify row_number() over (partition by asked.row_no order by round(distance, 9), donor.row_no) <= 5
)
select row_no, avg(nearest.rent) as predicted, max(distance) as max_distance
from points left join nearest using (row_no)
group by row_no
