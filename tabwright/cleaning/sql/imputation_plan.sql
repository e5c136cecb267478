-- uses: upload_columns, upload_first_rows
with kept as (
    select * from upload_cells semi join upload_first_rows using (table_name, row_no)
    where table_name in ('purchases', 'dwellings')
), gaps as (
    select table_name, column_name, 100 * (count(*) - count(txt)) / count(*) as pct, avg(x) as kept_mean,
        median(x) as kept_median
    from kept
    group by all
), modes as (
    select table_name, column_name, x as mode_number, if(is_number, null, txt) as mode_text
    from (select table_name, column_name, is_number, x, txt, count(*) as n from kept where txt is not null group by all)
    qualify row_number() over (partition by table_name, column_name order by n desc, x, txt) = 1
)
select table_name, column_name, pct as missing_pct,
    case semantic_type
        when 'numeric' then case when pct < 5 then if(abs(skewness) > 1, 'median', 'mean')
            when pct < 30 then 'knn' else 'median_with_indicator' end
        when 'categorical' then if(pct < 10, 'mode', 'missing_category')
        when 'datetime' then 'forward_backward_fill'
        else 'skip' end as strategy,
    case when strategy = 'mean' then kept_mean when strategy like 'median%' then kept_median
        when strategy = 'mode' then mode_number end as fill_number,
    case strategy when 'mode' then mode_text when 'missing_category' then 'Missing' end as fill_text
from gaps join upload_columns using (table_name, column_name) left join modes using (table_name, column_name)
where pct > 0
