WITH rows AS (SELECT DISTINCT ON (workbook, sheet_index, row_index) * FROM sheet_rows)
SELECT workbook, sheet_index, arg_min(sheet_name, row_index) AS sheet_name, min(row_index) AS header_row,
       arg_min(cells, row_index) AS header
FROM rows WHERE row_index < 4 AND contains(cells[1], 'id')
GROUP BY 1, 2
