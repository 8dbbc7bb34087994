WITH rules(ending, plural) AS (
    VALUES ('', 's'), ('s', 'ses'), ('x', 'xes'), ('z', 'zes'), ('ch', 'ches'), ('sh', 'shes'),
           ('man', 'men'), ('y', 'ies')
), proposals AS (
    SELECT left(noun, length(noun) - length(ending)) || plural AS form, noun
    FROM nouns JOIN rules ON ends_with(noun, ending)
    UNION
    SELECT irregular_form, noun FROM nouns WHERE irregular_form IS NOT NULL
)
SELECT form, first(noun ORDER BY length(noun), noun) AS lemma, count(*)::INT AS candidates
FROM proposals
GROUP BY form
