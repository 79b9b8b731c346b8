SELECT p.deviceId
FROM device_profiles p
WHERE p.tags['member_level'] IN ('gold', 'platinum')
  AND p.tags['age_band'] = '25-34'
  AND EXISTS (SELECT 1 FROM device_events e
              WHERE e.deviceId = p.deviceId AND e.eventId = 'payOrder'
                AND try_cast(e.properties['amount'] AS DECIMAL(38, 10)) >= 100)
