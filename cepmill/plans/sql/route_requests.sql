SELECT request_id, route, table_origin, code_column, total_codes FROM routed_requests
