-- uses: upload_cells
select table_name, column_name, kind, txt, x, trimmed, count(*) as n, min(row_no) as first_row_no
from upload_cells
where txt is not null
group by all
