coalesce(array_to_string(
    list_transform(list_sort(map_entries(attrs)), lambda e: e.key || '=' || e.value), ';'), '')
