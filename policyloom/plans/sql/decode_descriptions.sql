-- The names of each policy's office and of its owner's occupation.
WITH valid AS (
    FROM {description}
    SEMI JOIN (FROM {code_item} WHERE validflag = '1')
        ON itempfx = descpfx AND itemtabl = desctabl AND itemitem = descitem
)
SELECT DISTINCT
    chdrnum AS policy_no, register_cd, office.longdesc AS office_name,
    occpcode AS occupation_code, job.longdesc AS occupation
FROM {policies}
LEFT JOIN {client} ON clntnum = cownnum
LEFT JOIN (
    FROM valid WHERE descpfx = 'IT' AND desctabl = 'T5696' AND desclang = 'E' AND desccoy = '2'
) office ON office.descitem = register_cd
LEFT JOIN (FROM valid WHERE desctabl = 'T3644' AND desccoy = '9') job ON job.descitem = occpcode
