-- Each policy's postal address and its agent's payee.
SELECT DISTINCT chdrnum AS policy_no, cltpcode, cltaddr04, cltaddr05, payclt
FROM {policies}
LEFT JOIN {client} ON clntnum = cownnum
LEFT JOIN {payee} USING (agntnum)
