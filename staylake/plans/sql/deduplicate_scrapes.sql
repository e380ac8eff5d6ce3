-- after: warehouse
SELECT * FROM dedup_all
