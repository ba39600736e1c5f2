-- partition_key_skew: DuckDB statement of the job's result over the stored tables, registered as views.
with d as (select distinct on (partition, "offset") partition, "offset", msg_key from post_messages),
k as (select partition, msg_key, count(*) as n from d group by all),
p as (select partition, sum(n) as records, sum(n) filter (where msg_key is not null) as keyed,
             count(msg_key) as keys from k group by all),
t as (select partition, arg_min(msg_key, (-n, msg_key)) as top_key, max(n) as top_n
      from k where msg_key is not null group by all)
select p.partition, p.records::bigint as records, coalesce(p.keyed, 0)::bigint as keyed, p.keys::bigint as keys,
       t.top_key, t.top_n / p.records as top_share
from p left join t using (partition)
