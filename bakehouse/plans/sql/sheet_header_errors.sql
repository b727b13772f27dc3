SELECT DISTINCT s.workbook, s.sheet_index, s.sheet_name FROM sheet_rows s
WHERE NOT EXISTS (
  SELECT 1 FROM sheet_rows h
  WHERE h.workbook = s.workbook AND h.sheet_index = s.sheet_index AND h.row_index < 4 AND contains(h.cells[1], 'id')
)
