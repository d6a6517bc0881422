SELECT column_name, found_value, count(*) AS student_count
FROM (
    SELECT 'acquisition_channel' AS column_name, acquisition_channel AS found_value
    FROM raw_students
    WHERE acquisition_channel NOT IN (
        'Search Ads', 'Organic', 'Referral', 'Social & Video', 'Email', 'Employers, B2B', 'Podcast'
    )
    UNION ALL
    SELECT 'persona', persona
    FROM raw_students
    WHERE persona NOT IN ('career_builder', 'hobbyist', 'newcomer', 'test_taker')
    UNION ALL
    SELECT 'first_subject', first_subject
    FROM raw_students
    WHERE first_subject NOT IN (
        'english', 'spanish', 'german', 'japanese', 'mandarin', 'arabic', 'korean', 'swahili'
    )
)
GROUP BY ALL
