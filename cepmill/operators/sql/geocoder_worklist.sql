SELECT zipcode, query_text
FROM directory_queries ANTI JOIN addresses USING (zipcode) ANTI JOIN gazetteer USING (query_text)
