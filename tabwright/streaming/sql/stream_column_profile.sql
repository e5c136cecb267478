-- uses: profile_report
select column_name, (select count(*) from purchases) as n_rows, missing_count, missing_pct, mean, std, min_value,
    max_value
from profile_report
