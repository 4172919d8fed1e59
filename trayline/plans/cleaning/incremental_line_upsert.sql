-- uses: merged_rows
SELECT * EXCLUDE (first_src_row, line_item_id, sold_at) FROM merged_rows
