-- uses: upload_cells
with numbers as (
    select * from upload_cells where table_name = 'purchases' and is_number
), points as (
    select spec_id, if(b.x is null, null, a.x) as x, if(a.x is null, null, b.x) as y
    from chart_specs
    join numbers a on a.column_name = x_column
    join numbers b on b.column_name = y_column and b.row_no = a.row_no
    where chart_type = 'scatter'
), lines as (
    select spec_id, regr_slope(y, x) as slope, regr_intercept(y, x) as intercept, min(x) as x_min, max(x) as x_max,
        if(min(y) < max(y), corr(x, y), null) as r
    from points group by spec_id having count(x) >= 3 and min(x) < max(x)
)
select *, case when abs(r) > 0.6 then 'Strong' when abs(r) > 0.3 then 'Moderate' when r is not null then 'Weak' end
    as strength, case when r > 0 then 'positive' when r <= 0 then 'negative' end as direction
from (select spec_id, count(x) as n_points from points group by all) left join lines using (spec_id)
