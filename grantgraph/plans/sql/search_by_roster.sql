-- uses: current_projects, application_investigators
WITH roster AS (
    FROM current_projects WHERE activity = 'R01'
), people AS (
    SELECT DISTINCT lower(trim(sides[2], ' ') || ' ' || trim(sides[1], ' ')) AS wanted
    FROM (SELECT string_split(replace(unnest(string_split(pi_names, ';')), '(contact)', ''), ',') AS sides FROM roster)
    WHERE len(sides) = 2 AND trim(sides[1], ' ') != '' AND trim(sides[2], ' ') != ''
), organizations AS (
    SELECT DISTINCT lower(org_name) AS wanted FROM roster WHERE org_name != ''
), investigators AS (
    SELECT appl_id, unnest(principal_investigators) AS person FROM project_records
), officers AS (
    SELECT appl_id, unnest(program_officers) AS person FROM project_records
)
SELECT 'pi_profile_ids' AS criterion, person.profile_id::VARCHAR AS list_value, appl_id
FROM investigators
WHERE person.profile_id IN (SELECT pi_id FROM application_investigators JOIN roster USING (application_id))
UNION SELECT 'pi_names', wanted, appl_id FROM investigators JOIN people ON contains(lower(person.full_name), wanted)
UNION SELECT 'po_names', wanted, appl_id FROM officers JOIN people ON contains(lower(person.full_name), wanted)
UNION
SELECT 'org_names', wanted, appl_id
FROM project_records JOIN organizations ON contains(lower(organization.name), wanted)
UNION
SELECT 'org_names_exact_match', wanted, appl_id
FROM project_records JOIN organizations ON lower(organization.name) = wanted
UNION
SELECT 'org_cities', lower(organization.city), appl_id
FROM project_records
WHERE lower(organization.city) IN (SELECT lower(org_city) FROM roster WHERE org_city != '')
