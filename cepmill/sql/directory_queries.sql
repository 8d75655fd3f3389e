-- Each directory record once, with the text that the geocoder is asked.
SELECT DISTINCT *, concat(zipcode, ' ', street, ' ', city) AS query_text FROM postal_directory
