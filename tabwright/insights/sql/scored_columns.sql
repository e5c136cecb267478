-- uses: upload_columns
-- The purchases columns with their scores, given the few name cues that occur in that table.
select *, std / (abs(mean) + 1e-9) as variation, round(case
    when contains(column_name, '_id') or (n_unique > 0.9 * n_rows and (n_rows > 50 or not is_number)) then 0
    when is_number then (
        case when variation > 1 then 3 when variation > 0.5 then 2 when variation > 0.1 then 1 else 0.2 end
        + case when max_value - min_value > 100 then 1.5 when max_value - min_value > 10 then 1
            when max_value - min_value > 1 then 0.5 else 0.1 end
        + if(regexp_matches(column_name, 'sales|price|cost|quantity|count|rating'), 3, 0)
    ) * if(n_unique <= 7, 0.5, 1)
    else (
        case when n_unique between 3 and 15 then 2.5 when n_unique between 2 and 30 then 1.5
            when n_unique <= 50 then 0.5 else 0.1 end
        + if(regexp_matches(column_name, 'category|type|region|status|channel|product'), 2, 0)
    ) * if(n_unique > 1 and spread_pct < 5, 0.3, 1) end, 2)::double as score
from upload_columns
where table_name = 'purchases' and kind != 'timestamp'
