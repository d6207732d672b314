-- Final counts of the incident stream: rows per FBI code.
{{incidents_by_fbi_code}}
