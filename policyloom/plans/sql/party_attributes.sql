-- Each proposer's education, occupation type and three underwriting answers.
SELECT DISTINCT
    pos_application_rk, party_rk, school.reference_desc AS education, job.reference_desc AS occupation_type,
    answer_216, answer_214, answer_220
FROM (FROM {party_role} WHERE party_role_rk = 27578 AND pos_application_rk IS NOT NULL AND party_rk IS NOT NULL)
LEFT JOIN {party} USING (party_rk)
LEFT JOIN {party_detail} USING (party_rk)
LEFT JOIN (SELECT party_rk, answer_text AS answer_216 FROM {answer} WHERE question_rk = 216) USING (party_rk)
LEFT JOIN (SELECT party_rk, answer_text AS answer_214 FROM {answer} WHERE question_rk = 214) USING (party_rk)
LEFT JOIN (SELECT party_rk, answer_text AS answer_220 FROM {answer} WHERE question_rk = 220) USING (party_rk)
LEFT JOIN {reference} school ON school.reference_rk = education_qualification_rk
LEFT JOIN {reference} job ON job.reference_rk = occupation_type_rk
