SELECT run_id, total_batches AS ok_batches, failed_batches,
       round(1000 * total_batches / nullif(total_batches + failed_batches, 0)) / 10 AS success_pct,
       round(1000 * (total_batches - failed_batches) / nullif(total_batches, 0)) / 10 AS net_success_pct
FROM run_totals
