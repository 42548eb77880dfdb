-- include settled_history,
-- paired: each settled row with the values of the preceding calendar day.
paired AS (
    SELECT today.*, before.close AS previous_close, before.volume AS previous_volume
    FROM settled today
    LEFT JOIN settled before ON before.symbol = today.symbol AND before.date = today.date - 1
)
