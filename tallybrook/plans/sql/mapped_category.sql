coalesce((SELECT maps_to FROM {{rule_set 'category'}} WHERE term = <argument>), 'other')
