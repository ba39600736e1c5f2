-- ingest_feed_to_topic: DuckDB statement of the job's result over the stored tables, registered as views.
select line_id, conn_id, seq, payload as value from feed_lines
where json_valid(payload) and json_type(payload) = 'OBJECT' and json_type(payload, '$.text') is not null
