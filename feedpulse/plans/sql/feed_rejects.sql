-- feed_rejects: DuckDB statement of the job's result over the stored tables, registered as views.
select line_id, conn_id,
       case when trim(payload, ' ' || chr(9) || chr(10) || chr(13)) = '' then 'empty' else 'bad_json' end as reason,
       payload
from feed_lines where not coalesce(json_valid(payload), false)
