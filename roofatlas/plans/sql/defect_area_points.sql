SELECT annotation_id, vision_classifier_id, malady, area AS area_malady, property_id,
       if(isfinite(latitude), latitude, NULL) AS latitude, if(isfinite(longitude), longitude, NULL) AS longitude
FROM ($resolved_readings)
WHERE area > 0
