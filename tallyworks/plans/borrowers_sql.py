"""DuckDB reference queries for :mod:`tallyworks.plans.borrowers`."""

from tallyworks.plans.statistics_sql import unpivot_sql, rule_counts_sql

BORROWER_CTES = r"""
WITH rounded AS (
    SELECT * REPLACE (round_even(total_income * 100, 0) / 100 AS total_income) FROM borrowers
),
repaired AS (
    SELECT * EXCLUDE (row_no), min(row_no) AS row_no, count(*) AS copies
    FROM (
        SELECT * REPLACE (
            CASE children WHEN -1 THEN 0 WHEN 20 THEN (
                SELECT floor(median(children))::INT FROM borrowers WHERE children BETWEEN 0 AND 5
            ) ELSE children END AS children,
            CASE dob_years WHEN 0 THEN (
                SELECT floor(median(dob_years))::INT FROM borrowers WHERE dob_years > 0
            ) ELSE dob_years END AS dob_years,
            CASE gender WHEN 'XNA' THEN (
                SELECT gender FROM borrowers WHERE gender IN ('F', 'M')
                GROUP BY gender ORDER BY count(*) DESC, gender LIMIT 1
            ) ELSE gender END AS gender,
            lower(education) AS education,
            lower(family_status) AS family_status,
            try_cast(trunc(abs(coalesce(days_employed, 0))) AS BIGINT) AS days_employed,
            coalesce(nullif(total_income, 0), (
                SELECT round_even(avg(total_income) * 100, 0) / 100
                FROM rounded WHERE total_income > 0
            )) AS total_income
        )
        FROM rounded
    )
    GROUP BY ALL
),
purposes AS (
    SELECT row_no,
        list_transform(
            regexp_extract_all(coalesce(purpose, ''), '\p{L}+'),
            lambda word: CASE lower(word)
                WHEN 'жилья' THEN 'жилье' WHEN 'жильё' THEN 'жилье'
                WHEN 'автомобиля' THEN 'автомобиль' WHEN 'образования' THEN 'образование'
                WHEN 'свадьбу' THEN 'свадьба' WHEN 'свадьбы' THEN 'свадьба'
                WHEN 'недвижимости' THEN 'недвижимость' ELSE lower(word) END
        ) AS words,
        list_filter(
            words,
            lambda word: word IN ('жилье', 'автомобиль', 'образование', 'свадьба', 'недвижимость')
        )[1] AS category
    FROM borrowers
)
"""

REPAIRED = f"""
{BORROWER_CTES}
SELECT row_no, children, days_employed, dob_years, education, family_status, gender, total_income,
    copies
FROM repaired
"""

RULE_VIOLATIONS = rule_counts_sql(
    "borrowers",
    {
        "children_range": "children BETWEEN 0 AND 5",
        "adult": "dob_years >= 18",
        "gender_known": "gender IN ('F', 'M')",
        "debt_flag": "debt IN (0, 1)",
        "income_sign": "total_income >= 0",
        "tenure_sign": "days_employed >= 0",
        "tenure_within_life": "abs(days_employed) <= 366 * dob_years::BIGINT",
    },
)

_CATEGORICAL_COLUMNS = (
    "children education family_status gender income_type debt purpose".split()
)

VALUE_COUNTS = f"""
SELECT column_name, v AS value_text, count(*) AS n,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, v) AS place
FROM ({unpivot_sql("borrowers", _CATEGORICAL_COLUMNS, "VARCHAR")})
WHERE v IS NOT NULL GROUP BY column_name, v
"""

PURPOSE_LEMMAS = f"""
{BORROWER_CTES}
SELECT row_no, coalesce(array_to_string(words, ' '), '') AS lemmas, len(words)::INT AS n_lemmas,
    category
FROM purposes
"""

PURPOSE_VOCABULARY = f"""
{BORROWER_CTES}
SELECT lemma, count(*) AS occurrences, min(row_no) AS first_row_no,
    row_number() OVER (ORDER BY min([row_no, word_no])) AS place
FROM (SELECT row_no, unnest(words) AS lemma, generate_subscripts(words, 1) AS word_no FROM purposes)
GROUP BY lemma
"""
