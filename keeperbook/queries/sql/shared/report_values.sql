-- The 22 formatted values of every profile.
-- uses: keeper_stats
SELECT keeper_address, array_to_string(
    [coalesce(first_keeper_day::VARCHAR, 'nan'), coalesce(number_of_days_keeping::VARCHAR, 'nan')]
    || [coalesce(format('{:,.2f}', x), 'nan') FOR x IN [
        avg_daily_consume_events_reward, best_consume_events_reward, worst_consume_events_reward,
        avg_daily_other_events_reward, best_other_events_reward, worst_other_events_reward]]
    || [coalesce(format('{:.1f}', x * 100), 'nan') || '%' FOR x IN [
        avg_daily_consume_events_pct_of_time, best_consume_events_pct_of_time,
        worst_consume_events_pct_of_time, avg_daily_other_events_pct_of_time,
        best_other_events_pct_of_time, worst_other_events_pct_of_time]]
    || [format('{:,}', x) FOR x IN [
        total_transactions_confirmed, cache_perp_markets_txns, cache_prices_txns,
        cache_root_banks_txns, update_root_bank_txns, update_funding_txns, consume_events_txns]]
    || [format('{:,.2f}', total_sol_burn)], '|') AS report_values
FROM keeper_stats
