-- The sheets of the two standard forms. Their rules are read off the report ids.
standard_reports AS (
    SELECT 'hospstat' AS form, unnest([
        'I20_stac_pd', 'I21_stac_pd', 'I22_stac_pd', 'I24_stac_pd', 'I60-I66_stac_pd',
        'I63,I65,I66_stac_pd', 'I60,I61,I62,I64_stac_pd', 'J00-J98_stac_pd', 'J12-J16,J18_stac_pd',
        'J44,J47_stac_pd', 'J45,J46_stac_pd', 'K00-K92_stac_pd', 'K25-K26_stac_pd',
        'K70-K76_stac_pd', 'K85-K86_stac_pd']) AS report_id
    UNION ALL
    SELECT 'trudstat', unnest([
        'C00-C98_trud_pd', 'C44_trud_pd', 'I20-I25_trud_pd', 'I21_stac_pd', 'I22_stac_pd',
        'I24_stac_pd', 'I60-I66_stac_pd', 'I60-I70_trud_pd', 'I63,I65,I66_stac_pd',
        'I60,I61,I62,I64_stac_pd', 'J12-J16,J18_stac_pd', 'J44,J47_stac_pd', 'J45,J46_stac_pd',
        'K00-K92_stac_pd', 'K25-K26_stac_pd', 'K70-K76_stac_pd', 'K85-K86_stac_pd'])),
report_parts AS (
    SELECT report_id, unnest(split(split_part(report_id, '_', 1), ',')) AS part FROM standard_reports),
report_codes AS (
    SELECT DISTINCT report_id, mkb, part IN ('I65', 'I66') AS only_itself
    FROM report_parts JOIN (SELECT DISTINCT mkb FROM causes) ON CASE
        WHEN part = 'I20' THEN mkb = 'I20.0'
        WHEN length(part) = 3 THEN mkb[:3] = part
        WHEN part IN ('C00-C98', 'I60-I70') THEN mkb >= part[:3] || '%' AND mkb < part[5:]
        ELSE mkb >= part[:3] || '%' AND mkb[:3] <= part[5:] END),
sheets AS (
    SELECT *, form = 'hospstat' AND report_id LIKE 'I2%' AS with_outcome
    FROM standard_reports JOIN (VALUES
        ('hospstat', 'all', ['3'], NULL, NULL),
        ('trudstat', 'мужчины', NULL, 1, 59),
        ('trudstat', 'женщины', NULL, 0, 54)
    ) AS populations(form, sheet, only_places, only_sex, oldest) USING (form)),
