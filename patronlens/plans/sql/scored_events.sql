SELECT profile_id, event_date, event_name, weight::DOUBLE AS base_weight, age::INT AS days_since,
    by_age::DOUBLE AS recency_mult, repeats AS event_frequency, by_repeats::DOUBLE AS frequency_mult,
    score::DOUBLE AS event_score
FROM event_factors
