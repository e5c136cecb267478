-- uses: value_log
with quartered as (
    select *, quantile_cont(actual, 0.25) over own as q25, quantile_cont(actual, 0.75) over own as q75
    from value_log
    window own as (partition by model_name)
), bands as (
    select model_name, band, turn, count(*) as n_rows, avg(abs_error) as mae, avg(abs_error ** 2) as mse,
        sqrt(avg(abs_error ** 2)) as rmse, median(abs_error) as median_error
    from quartered, lateral (values ('low', 1, actual <= q25), ('mid', 2, actual > q25 and actual < q75),
        ('high', 3, actual >= q75), ('all', 4, true)) membership (band, turn, applies)
    where applies
    group by all
)
select * exclude (turn),
    row_number() over (partition by model_name order by band = 'all', round(mae, 9) desc, turn) = 1 as is_worst
from bands
