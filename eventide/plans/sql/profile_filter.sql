SELECT DISTINCT e.recordId, e.deviceId
FROM device_events e
WHERE EXISTS (SELECT 1 FROM device_profiles p
              WHERE p.deviceId = e.deviceId
                AND p.tags['member_level'] = 'gold'
                AND p.tags['city_tier'] = '1')
