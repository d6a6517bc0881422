SELECT unnest([
    '2025-09-30', '2025-10-30', '2025-11-30', '2025-12-15', '2025-12-30',
    '2026-01-15', '2026-01-30', '2026-02-28', '2026-03-15'
])::TIMESTAMP AS cutoff_ts
