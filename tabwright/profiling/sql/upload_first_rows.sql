-- uses: upload_cells
-- The first row of each set of equal records.
select table_name, min(row_no) as row_no
from (select table_name, row_no, list(coalesce((x + 0)::varchar, txt) order by column_no) as record
    from upload_cells group by all)
group by table_name, record
