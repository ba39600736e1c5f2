-- feed_redeliveries: DuckDB statement of the job's result over the stored tables, registered as views.
select payload, count(*) as deliveries, arg_min(line_id, (received_at, line_id)) as first_line_id,
       count(distinct conn_id) as conns
from feed_lines where payload <> '' group by payload having count(*) >= 2
