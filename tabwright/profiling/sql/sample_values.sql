-- uses: upload_values
select column_name, (row_number() over (partition by column_name order by first_row_no))::int as place,
    txt as value_text, first_row_no, count(*) over (partition by column_name) as n_unique
from upload_values
where table_name = 'purchases' and kind in ('string', 'integer')
qualify n_unique <= 10 or place <= 5
