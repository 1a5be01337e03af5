SELECT field_name, code_value, trim(code_label, ' ') AS label
FROM code_labels
WHERE label <> ''
QUALIFY row_number() OVER (PARTITION BY field_name, code_value ORDER BY edition DESC NULLS LAST, label) = 1
