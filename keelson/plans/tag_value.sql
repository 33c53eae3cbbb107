SELECT group_name, list_filter(tags, lambda t: t.Key = 'INSTANCE_GROUP')[1].Value AS tag_value FROM scaling_groups
