-- uses: class_log
select model_name, make_timestamp(epoch_us(scored_at))::date as scored_day, actual, count(*) as n_rows,
    count(*) filter (predicted != actual) as n_errors, 100 * n_errors / n_rows as error_pct
from class_log
group by model_name, scored_day, actual
