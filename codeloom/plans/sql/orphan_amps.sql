SELECT APID, VPID FROM amps WHERE VPID NOT IN (SELECT VPID FROM vmps)
