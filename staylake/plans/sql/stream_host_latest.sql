-- after: warehouse
SELECT * FROM hosts_all
