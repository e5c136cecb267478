-- uses: upload_columns
select column_name, missing_count, missing_pct, n_unique,
    if(column_name like '%\_id' escape '\', null,
        columns(['mean', 'std', 'min_value', 'q25', 'median', 'q75', 'max_value', 'skewness', 'kurtosis']))
from upload_columns
where table_name = 'purchases'
