-- uses: upload_cells
with cells as (
    select * from upload_cells where table_name = 'purchases'
), kinds as (
    select * from upload_schemas where table_name = 'purchases'
), runnable as (
    select *,
        (select column_name from kinds where column_name = color_column and kind = 'string'
            and column_name != x_column) as color,
        (select column_name from kinds where column_name = filter_column and (kind = 'string' or is_number)
            and filter_value != '') as filtered
    from chart_specs
    where x_column in (select column_name from kinds where kind in ('string', 'integer'))
        and y_column in (select column_name from kinds where is_number) and x_column != y_column
        and (aggregation != 'none' or chart_type in ('bar', 'pie'))
), charts as (
    select *, if(coalesce(aggregation, 'none') = 'none',
        if(chart_type = 'bar' and color is not null, 'mean', 'sum'), aggregation) as measure
    from runnable
), results as (
    select spec_id, sort_order, top_n, xs.txt as x_value, coalesce(colors.txt, '') as color_value,
        case measure when 'sum' then coalesce(sum(ys.x), 0) when 'count' then count(ys.x)
            when 'median' then median(ys.x) when 'max' then max(ys.x) when 'min' then min(ys.x)
            else avg(ys.x) end as y_value
    from charts
    join cells xs on xs.column_name = x_column
    join cells ys on ys.column_name = y_column and ys.row_no = xs.row_no
    left join cells colors on colors.column_name = color and colors.row_no = xs.row_no
    left join cells filters on filters.column_name = filtered and filters.row_no = xs.row_no
    where xs.txt is not null and (color is null or colors.txt is not null)
        and (filtered is null
            or if(filters.is_number, filters.x = try_cast(filter_value as double), filters.txt = filter_value))
    group by spec_id, sort_order, top_n, measure, xs.txt, colors.txt
)
select spec_id, x_value, color_value, y_value
from results
qualify coalesce(top_n, 0) <= 0 or y_value is not null and row_number() over (partition by spec_id
    order by if(sort_order = 'ascending', y_value, -y_value) nulls last, x_value, color_value) <= top_n
