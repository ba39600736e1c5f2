-- event_type_counts: DuckDB statement of the job's result over the stored tables, registered as views.
select count(*) as count, event_type, (epoch_us(ts) // 1000) - (epoch_us(ts) // 1000) % 10000 as window_start_ms
from events where ts is not null group by all
