-- after: warehouse
SELECT * FROM hist_hosts
